"""Models learned from past claims: denial risk, appeal success, days to pay, cash and payer segments."""
