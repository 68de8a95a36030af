"""Fixed business vocabularies shared by the analyses.

These are plain values that results depend on exactly: the spelling of a country decides its
region, a category code decides its department label, and so on.  They are kept as literal Python
data so that Spark can inline them as map literals or ``isin`` lists inside generated code.
"""

from __future__ import annotations

# Country spelling -> market region.  Matching is exact (case and spaces count); any other text,
# empty or NULL belongs to the region named by UNMAPPED_REGION.
COUNTRY_TO_REGION: dict[str, str] = {
    # North America
    "United States": "North America", "Canada": "North America",
    # Europe
    "Germany": "Europe", "Switzerland": "Europe", "Austria": "Europe",
    "France": "Europe", "Netherlands": "Europe", "Belgium": "Europe",
    "Luxembourg": "Europe", "Sweden": "Europe", "Norway": "Europe",
    "Finland": "Europe", "Denmark": "Europe", "Iceland": "Europe",
    "Faroe Islands": "Europe", "Svalbard and Jan Mayen": "Europe",
    "United Kingdom": "Europe", "Ireland": "Europe", "Jersey": "Europe",
    "Spain": "Europe", "Andorra": "Europe", "Portugal": "Europe",
    "Czech Republic": "Europe", "Greece": "Europe", "Estonia": "Europe",
    "Hungary": "Europe", "Slovakia": "Europe", "Poland": "Europe",
    "Malta": "Europe", "Cyprus": "Europe", "Latvia": "Europe",
    "Ukraine": "Europe", "Russian Federation": "Europe", "Italy": "Europe",
    # APAC
    "Australia": "APAC", "New Zealand": "APAC", "Japan": "APAC",
    "Thailand": "APAC", "Indonesia": "APAC", "Philippines": "APAC",
    "Singapore": "APAC", "Malaysia": "APAC", "Hong Kong": "APAC",
    "Cambodia": "APAC", "Chinese Taipei": "APAC", "Fiji": "APAC",
    "French Polynesia": "APAC", "Korea, Republic of": "APAC",
    "Samoa": "APAC", "Tonga": "APAC", "Vanuatu": "APAC",
    # South America
    "Mexico": "South America", "Bonaire, Sint Eustatius and Saba": "South America",
    "Colombia": "South America", "Costa Rica": "South America",
    "Curacao": "South America", "Curaçao": "South America",
    "Panama": "South America", "Peru": "South America",
    "Guatemala": "South America", "Brazil": "South America",
    "Argentina": "South America", "Ecuador": "South America",
    "Guadeloupe": "South America", "Chile": "South America",
    "Dominican Republic": "South America", "Aruba": "South America",
    "Bahamas": "South America", "Martinique": "South America",
    "Bolivia, Plurinational State of": "South America",
    "Honduras": "South America", "Paraguay": "South America",
    "Saint Barthelemy": "South America", "Saint Barthélemy": "South America",
    "Saint Kitts and Nevis": "South America",
    "Saint Martin (French part)": "South America", "Uruguay": "South America",
    # MEA
    "South Africa": "MEA", "Morocco": "MEA", "Reunion": "MEA", "Réunion": "MEA",
    "Georgia": "MEA", "Mauritius": "MEA", "Egypt": "MEA",
    "Namibia": "MEA", "Congo, the Democratic Republic of the": "MEA",
    "Israel": "MEA", "Kenya": "MEA",
    "Cote d'Ivoire": "MEA", "Côte d'Ivoire": "MEA",
    "Ghana": "MEA", "Nigeria": "MEA", "Turkey": "MEA",
}

# The named regions in display order, and the bucket for every unmapped country.
REGION_ORDER: tuple[str, ...] = ("North America", "South America", "Europe", "APAC", "MEA")
UNMAPPED_REGION = "Other"

# ISO 3166-2 subdivision code (as found in the address JSON) -> US state name.
STATE_CODE_TO_NAME: dict[str, str] = {
    "US-AL": "Alabama", "US-AK": "Alaska", "US-AZ": "Arizona", "US-AR": "Arkansas",
    "US-CA": "California", "US-CO": "Colorado", "US-CT": "Connecticut", "US-DE": "Delaware",
    "US-FL": "Florida", "US-GA": "Georgia", "US-HI": "Hawaii", "US-ID": "Idaho",
    "US-IL": "Illinois", "US-IN": "Indiana", "US-IA": "Iowa", "US-KS": "Kansas",
    "US-KY": "Kentucky", "US-LA": "Louisiana", "US-ME": "Maine", "US-MD": "Maryland",
    "US-MA": "Massachusetts", "US-MI": "Michigan", "US-MN": "Minnesota", "US-MS": "Mississippi",
    "US-MO": "Missouri", "US-MT": "Montana", "US-NE": "Nebraska", "US-NV": "Nevada",
    "US-NH": "New Hampshire", "US-NJ": "New Jersey", "US-NM": "New Mexico", "US-NY": "New York",
    "US-NC": "North Carolina", "US-ND": "North Dakota", "US-OH": "Ohio", "US-OK": "Oklahoma",
    "US-OR": "Oregon", "US-PA": "Pennsylvania", "US-RI": "Rhode Island", "US-SC": "South Carolina",
    "US-SD": "South Dakota", "US-TN": "Tennessee", "US-TX": "Texas", "US-UT": "Utah",
    "US-VT": "Vermont", "US-VA": "Virginia", "US-WA": "Washington", "US-WV": "West Virginia",
    "US-WI": "Wisconsin", "US-WY": "Wyoming", "US-DC": "Washington D.C.",
}

US_COUNTRY = "United States"
US_CURRENCY = "USD"
US_TOTAL_LABEL = "US Total"
# EUR -> USD rate applied to the EUR-only upsell values of United States reports.
EUR_TO_USD_FIXED = 1.0816

# Accounting category -> department label; any other category keeps its own text.
DEPARTMENT_LABELS: dict[str, str] = {
    "Accommodation": "Rooms", "FoodAndBeverage": "Food & Beverage",
    "Events": "Events & Meetings", "Wellness": "Wellness & Spa",
    "Facilities": "Facilities", "Sport": "Sport & Recreation",
    "Tourism": "Tourism", "Technology": "Technology",
    "SundryIncome": "Sundry Income", "ExternalRevenue": "External Revenue",
    "NotAssigned": "Not Assigned",
}
NOT_ASSIGNED_LABEL = "Not Assigned"

# Revenue types that are not operating revenue.
NON_OPERATING_REVENUE_TYPES: tuple[str, ...] = ("PaymentsRevenue", "TaxesRevenue")

# Categories left out of the upsell ranking.
NON_UPSELL_CATEGORIES: tuple[str, ...] = ("Payments", "Taxes", "NotAssigned")

# Floor-area field used as the denominator for each department's revenue per square metre.
CATEGORY_AREA_FIELD: dict[str, str] = {
    "Accommodation": "rooms_m2", "FoodAndBeverage": "dining_m2", "Events": "events_m2",
    "Wellness": "wellness_m2", "Sport": "wellness_m2",
}
MIN_AREA_ACCURACY = 3

# Payment type -> payment category, in the order categories are tested; others are OTHER_PAYMENT.
PAYMENT_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Card & Digital Payments",
     ("Card", "Digital Wallet", "Platform Card Payment", "Platform Alternative Payment")),
    ("Bank Transfer & Settlement", ("WireTransfer", "CrossSettlement", "Prepayment")),
    ("Invoice & Corporate Billing", ("Invoice", "Commission")),
    ("Voucher & Cheque", ("Voucher", "Cheque")),
    ("Cash", ("Cash",)),
)
OTHER_PAYMENT = "Other"

# Card network -> network family; others (NULL included) are OTHER_CARD.
CARD_FAMILIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Visa", ("Visa", "VPay", "CarteBleue")),
    ("Mastercard", ("MasterCard", "Maestro", "Bancontact", "Bancomat", "Giro")),
    ("Amex", ("Amex",)),
)
OTHER_CARD = "Other"

# Booking channel per origin under the three schemes, as (three_way, two_way, mix_worldwide).
# Commander splits on its sub-origin: 'Website' is online, anything else offline.  Origins not
# listed (Import, Unknown, NULL, other spellings) have no channel.  None means "no channel".
CHANNEL_SCHEMES: tuple[str, ...] = ("three_way", "two_way", "mix_worldwide")
CHANNEL_BY_ORIGIN: dict[str, tuple[str | None, str | None, str | None]] = {
    "ChannelManager": ("Third-Party", "Third-Party", "Third-Party Channels"),
    "Connector": ("Third-Party", "Third-Party", "Online Direct"),
    "Distributor": ("Online Direct", "Direct", "Online Direct"),
    "Navigator": ("Online Direct", "Direct", None),
}
COMMANDER_ORIGIN = "Commander"
COMMANDER_ONLINE_SUB_ORIGIN = "Website"
COMMANDER_ONLINE = ("Online Direct", "Direct", "Online Direct")
COMMANDER_OFFLINE = ("Offline Direct", "Direct", "Offline Direct")
# Origin whose bookings are migrated history rather than a sales channel.
IMPORT_ORIGIN = "Import"

# Reservation state codes.
STATE_CANCELLED = 4
STATE_NO_SHOW = 3

# Bucket tables: (label, lowest, highest) with None for an open end, tested in order; the last
# entry without bounds is the catch-all.
LEAD_TIME_BUCKETS: tuple[tuple[str, int | None, int | None], ...] = (
    ("0 - Same day", 0, 0), ("1-3 days", 1, 3), ("4-7 days", 4, 7), ("8-14 days", 8, 14),
    ("15-30 days", 15, 30), ("31-60 days", 31, 60), ("61-90 days", 61, 90),
    ("90+ days", None, None),
)
STAY_LENGTH_BUCKETS: tuple[tuple[str, int | None, int | None], ...] = (
    ("1 night", 1, 1), ("2 nights", 2, 2), ("3 nights", 3, 3), ("4-7 nights", 4, 7),
    ("8-14 nights", 8, 14), ("15+ nights", None, None),
)
GROUP_SIZE_BUCKETS: tuple[tuple[str, int | None, int | None], ...] = (
    ("1 guest", 1, 1), ("2 guests", 2, 2), ("3 guests", 3, 3), ("4-6 guests", 4, 6),
    ("7+ guests", None, None),
)

# Notice buckets of cancellations, days from cancelling to the planned arrival date.
NOTICE_BUCKETS: tuple[tuple[str, int | None, int | None], ...] = (
    ("Same day", 0, 0), ("1-7 days", 1, 7), ("8-30 days", 8, 30), ("31-90 days", 31, 90),
    ("90+ days", 91, None),
)
NOTICE_AFTER_ARRIVAL = "After arrival"
NOTICE_UNKNOWN = "Unknown"

# Hotel class display order; other members sort after them and the total first.
HOTEL_CLASS_ORDER: tuple[str, ...] = ("Luxury", "Upscale", "Midscale", "Economy")

# Sales channels of the upsell and check-in tables, in display order, with their source columns.
UPSELL_CHANNELS: tuple[tuple[str, str, str], ...] = (
    ("Booking Engine", "n_booking_engine", "avg_booking_engine"),
    ("Kiosk", "n_kiosk", "avg_kiosk"),
    ("Online Check-in (OCI)", "n_guest_portal", "avg_guest_portal"),
    ("Front Desk (PMS)", "n_front_desk", "avg_front_desk"),
)
ONLINE_CHECKIN_LABEL = "Online Check-in (OCI)"

# Open-ended validity marker of the exchange-rate table and the base currency.
OPEN_VALID_TO = "9999-12-31"
BASE_CURRENCY = "EUR"

WEEKDAYS: tuple[str, ...] = (
    "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday",
)
