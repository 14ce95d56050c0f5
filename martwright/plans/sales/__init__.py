"""Web sales: loyalty tiers and daily metrics. Revenue includes completed orders only."""
