"""End-to-end plans built from the operators, one module per subject."""
