"""Input tables (declared schemas, loading) and output tables (idempotent writes)."""
