"""Tables for the monthly report, the insight dashboard and follow-up analyses."""
