"""The network between divisions and partner organizations."""
