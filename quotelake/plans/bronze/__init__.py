"""Bronze layer jobs: parse typed quotes from page envelopes and audit the raw files."""
