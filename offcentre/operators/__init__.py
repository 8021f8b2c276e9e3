"""Distributed operations on any DataFrame: encoding, training, scoring and evaluation."""
