"""The three traffic reports and the maintenance jobs for their underlying count tables."""
