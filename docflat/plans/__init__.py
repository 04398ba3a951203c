"""End-to-end jobs and reports over a folder of registry tables."""
