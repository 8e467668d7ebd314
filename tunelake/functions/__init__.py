"""Column expressions and per-clip kernels."""
