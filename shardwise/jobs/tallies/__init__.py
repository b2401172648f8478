"""Validate and merge ``word,count`` files delivered by external producers."""
