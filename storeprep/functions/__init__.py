"""Column-level functions: field parsing, cleaning rules, calendar features and pixel kernels."""
