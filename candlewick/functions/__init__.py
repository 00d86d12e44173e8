"""Column-level building blocks (safe arithmetic, trailing windows, adjusted EMA, digamma)."""
