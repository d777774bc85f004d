"""DataFrame operators over bar series: windows, recurrences, indicators, signals, returns, trades."""
