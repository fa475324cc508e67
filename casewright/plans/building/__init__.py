"""Jobs that build, combine, store and export test cases."""
