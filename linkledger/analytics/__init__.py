"""Campaign, supporter and payment analytics, implemented as DataFrame transformations."""
