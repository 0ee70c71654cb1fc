"""Table and column name mappings for the book's source database."""

# Canonical table name -> source table name.
DATABASE_TABLES = {
    "sponsors": "sponsorlookup",
    "instruments": "ILSData",
    "terms": "ILSTerms",
    "analyses": "ilsactivitymonitor",
    "quotes_ak": "BrokerAK",
    "quotes_swissre": "BrokerSwissRe",
    "quotes_rbc": "BrokerRBC",
    "quotes_bloomberg": "BloombergCATBondData",
}

_QUOTE_COLUMNS = {"CUSIP": "cusip", "DateOfIndication": "indication_date"}

# Source column name -> canonical column name, per table.
DATABASE_COLUMNS = {
    "sponsors": {
        "SponsorID": "sponsor_id",
        "Sponsor": "sponsor_name",
        "IsSponsorDeleted": "sponsor_deleted",
    },
    "instruments": {
        "ILSInstrumentID": "instrument_id",
        "SponsorID": "sponsor_id",
        "ILSName": "instrument_name",
        "Status": "status",
        "Security_or_Reinsurance_Type": "security_type",
        "CUSIP_ID": "cusip",
        "IsILSDeleted": "instrument_deleted",
    },
    "terms": {
        "ILSInstrumentID": "instrument_id",
        "AnalysisSID": "analysis_id",
        "InuringSequenceNumber": "inuring_seq",
        "InceptionDate": "inception_date",
        "ExpirationDate": "expiration_date",
        "PrincipalAmount": "principal_amount",
        "PercentAnnualSpread": "annual_spread_pct",
    },
    "analyses": {
        "AcctGrpId": "instrument_id",
        "ActivityID": "analysis_id",
        "IsDefaultAnalysis": "is_default",
        "AnalysisType": "analysis_type",
        "Vendor": "vendor",
    },
    "quotes_ak": _QUOTE_COLUMNS,
    "quotes_swissre": {**_QUOTE_COLUMNS, "NotionalOutstanding": "notional_outstanding"},
    "quotes_rbc": _QUOTE_COLUMNS,
    "quotes_bloomberg": {**_QUOTE_COLUMNS, "FLT_SPREAD": "floating_spread"},
}

# Source column used to partition each table's read across parallel connections.
PARTITION_COLUMNS = {
    "sponsors": "SponsorID",
    "instruments": "ILSInstrumentID",
    "terms": "AnalysisSID",
    "analyses": "ActivityID",
    "quotes_ak": "DateOfIndication",
    "quotes_swissre": "DateOfIndication",
    "quotes_rbc": "DateOfIndication",
    "quotes_bloomberg": "DateOfIndication",
}
