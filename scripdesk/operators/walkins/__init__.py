"""Walk-in counter analytics: agent scorecards, dashboard metrics and queue analysis."""
