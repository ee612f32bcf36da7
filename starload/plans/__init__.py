"""Load plans that stage source files and populate the six dimensions and the sales fact table."""
