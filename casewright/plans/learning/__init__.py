"""Jobs that fit rating models and text classifiers to evaluation data."""
