"""Preparing training text: quality, near copies, decontamination, privacy, packing and file formats."""
