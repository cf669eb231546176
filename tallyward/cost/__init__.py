"""Credit and token usage: billing, attribution, budgets and quotas."""
