"""Price series, token metadata and alternative valuations."""
