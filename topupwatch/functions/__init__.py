"""Column expressions for payloads, fees and UTC timestamps."""
