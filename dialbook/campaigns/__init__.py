"""Outbound call campaigns built on the contact list: targeting, suppression and outcome measurement."""
