"""Audience selection: customers above the combined two-shop spend threshold, or high earners other than top earners."""
