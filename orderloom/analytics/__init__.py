"""Customer, revenue, inventory and market basket analytics beyond the standard reports."""
