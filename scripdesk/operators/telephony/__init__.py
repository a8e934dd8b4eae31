"""Telephony operators for call report cleaning, report tracking and service metrics."""
