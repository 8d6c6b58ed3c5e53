"""Lazy DataFrame operators: cleaning, detection, rollups, alerts and analyses."""
