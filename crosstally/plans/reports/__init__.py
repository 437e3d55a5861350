"""Business reports on the valued fact."""
