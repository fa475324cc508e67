"""Jobs that profile and validate the sources, cases and logs."""
