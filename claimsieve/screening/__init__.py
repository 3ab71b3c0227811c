"""Core screening logic: features, five fraud rules, provider risk, claim scores and priorities."""
