"""Incrementally merge corrected and late-arriving order lines into existing tables without a full reload."""
