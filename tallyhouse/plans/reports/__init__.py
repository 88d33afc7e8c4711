"""Reports on shops, staff, products and vendors."""
