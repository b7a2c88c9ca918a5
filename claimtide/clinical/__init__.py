"""Clinical operations: patient census, referral conversion and patient identity resolution."""
