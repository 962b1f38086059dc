"""Whole jobs: directory loads, yearly profiles and contact-table cleansing."""
