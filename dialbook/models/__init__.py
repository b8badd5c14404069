"""Predictive models that help the call team decide whom to call, what to offer and when."""
