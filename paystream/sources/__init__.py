"""Readers for the raw inputs: the payment-event topic, staged JSON files
and the typed landing table."""
