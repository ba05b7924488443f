"""Column expressions: calendar parts, epoch conversions, tariff, ids, codecs."""
