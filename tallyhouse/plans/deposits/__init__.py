"""The deposit book: balance movements and distribution across customers and branches."""
