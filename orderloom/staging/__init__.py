"""Transform raw JSON rows into cleaned, typed events, order lines and products."""
