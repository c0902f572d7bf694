"""Column-level helpers: key normalization, type-driven cleaning, hashed
ids, safe arithmetic and statistical distribution tails."""
