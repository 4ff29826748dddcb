"""Cleaning and business analyses as DataFrame-to-DataFrame plans."""
