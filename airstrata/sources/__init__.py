"""Readers for the raw inputs. Every read uses an explicit schema; nothing is inferred."""
