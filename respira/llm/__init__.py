"""Preparing training text for language models: each module is one operator over whole documents."""
