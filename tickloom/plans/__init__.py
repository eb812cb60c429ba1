"""Multi-step jobs over stored tables: full and incremental warehouse builds."""
