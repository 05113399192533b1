"""Flights: landed booking files -> typed ticket fact + calendar -> questions."""
