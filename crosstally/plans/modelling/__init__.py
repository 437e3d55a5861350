"""Build staging views, facts and daily marts from the raw tables."""
