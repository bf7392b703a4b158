"""DataFrame-to-DataFrame operators of the readmission workflow."""
