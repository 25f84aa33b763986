"""Reports, estimates and models over replicated and synced data."""
