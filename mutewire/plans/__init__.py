"""Composed moderation plans and the reports built on them."""
