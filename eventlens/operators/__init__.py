"""DataFrame operators: sliding windows, rankings, running scans, lateness, joins and sequence detectors."""
