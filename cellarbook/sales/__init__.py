"""Reports on volume and revenue by region, brand and SKU."""
