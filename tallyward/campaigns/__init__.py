"""The campaign star schema: data mart, planning tables and standard reports."""
