"""Warehouse refresh jobs: full rebuilds, upserts and incremental refreshes by date."""
