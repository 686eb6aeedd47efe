"""Business rules for card product classification and benefit eligibility."""
