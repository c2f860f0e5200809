"""The model tables and every analysis built on them."""
