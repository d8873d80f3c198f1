"""Inventory positions, ageing, valuation and costing per SKU. A position is units sold minus units bought."""
