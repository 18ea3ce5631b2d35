"""Reports for tuning settings before a build and assessing dataset quality afterwards."""
