"""Payer and patient accounts receivable: aging, review worklists and balance history."""
