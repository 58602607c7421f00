"""Stop word lists, lowercased and with accents stripped."""

# Portuguese stop words for the exploratory reports.
PORTUGUESE_SHORT = frozenset("""
    a ao aos aquela aquelas aquele aqueles aquilo as ate com como da das de dela delas dele deles
    depois do dos e ela elas ele eles em entre essa essas esse esses esta estamos estao estas este
    estes estive estou eu havia isso isto ja lhe lhes mais mas me mesmo meu meus minha minhas muito
    na nas nem no nos nossa nossas nosso nossos num numa o os ou para pela pelas pelo pelos por qual
    quando que quem se seja sem sera seu seus so sua suas tambem te tenho teu teus tu tua tuas um
    uma voce voces vos
    """.split())

# Portuguese stop words for model features.
PORTUGUESE_FULL = PORTUGUESE_SHORT | frozenset("bem era foi ha nao sao ser ter".split())

# English stop words, excluded from every vocabulary.
ENGLISH = frozenset("""
    all an and are as at be but by for from had has have he if in is it its me my no not of on or
    our she so that the their they this to too very was we were will with you your
    """.split())
