"""Wallet behaviour and the flow of funds between wallets."""
