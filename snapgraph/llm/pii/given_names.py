"""Common given names in several languages, excluding names that are also common words."""

_NAMES = """
aaron abdul adam ahmed aisha alan albert alejandro alex alexander ali alice amanda amir amy ana
andrea andreas andrew angela ann anna anne anthony antonio arjun barbara ben benjamin bob brian
camille carla carlos carmen carol caroline catherine charles charlotte chloe chris christine
christopher claire claudia daniel david deborah dennis diana diego dmitri donald edward elena
elizabeth emily emma eric eva fatima fernando francesca francisco françois gabriel gary george
giovanni giulia hannah hans hassan heather helen henry hiroshi ibrahim igor ingrid isabel ivan
jacob jacques james jane jason javier jean jeffrey jennifer jessica joe john jonathan jorge josé
jose joseph joshua juan julia julie jürgen karen karl kate katherine kenji kevin klaus laura linda
lisa luca lucia lucy luis lukas manuel marco margaret maria maría marie marta martin mary matthew
mehmet melissa michael michelle miguel mike mohamed mohammed monika muhammad nancy natalia nicolas
nicole olga oliver olivia omar pablo patricia patrick paul pedro peter petra philippe pierre priya
rachel rahul raj rebecca richard robert ronald rosa ruth ryan sam samuel sandra sara sarah scott
sergei sharon simon sofia sophie stefan stephanie stephen steve steven susan thomas tim timothy tom
ursula victor wei william wolfgang yuki yusuf
"""

GIVEN_NAMES = frozenset(_NAMES.split())
