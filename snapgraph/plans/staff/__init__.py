"""The network linking science fields to staff and staff to divisions."""
