"""Data quality: check suites, audits, reconciliations, profiles and monitors."""
