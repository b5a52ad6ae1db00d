"""Readers and writers for trip files, weather exports, panels, flows, predictions and reports."""
