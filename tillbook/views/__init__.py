"""The cleaned tables and the customer profile that the reports are built on."""
