"""Data quality: table-level constraint checks, batch validation and audits."""
