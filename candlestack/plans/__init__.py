"""Jobs that chain operators and store their outputs."""
